SELECT id, title FROM titles WHERE id > 0
