SELECT id, title FROM titles WHERE title LIKE '%Night%'
