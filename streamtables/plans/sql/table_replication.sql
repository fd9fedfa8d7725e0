SELECT CAST(id AS VARCHAR) AS doc_id, id, CAST(json_object('id', id, 'title', title) AS VARCHAR) AS source FROM titles WHERE id > 0
