SELECT id, title FROM titles WHERE id NOT IN (1, 2, 3) UNION ALL SELECT * FROM (VALUES (1, 'The Long Harbour'), (2, 'Paper Lanterns'), (3, 'Night Ferry')) v(id, title)
