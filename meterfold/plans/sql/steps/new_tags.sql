-- with: tags_by_age
SELECT * EXCLUDE (age) FROM tags_by_age WHERE age = 'new'
