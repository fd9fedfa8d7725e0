SELECT CAST(id AS VARCHAR) AS doc_id, CAST(json_object('id', id, 'title', title) AS VARCHAR) AS source FROM titles
