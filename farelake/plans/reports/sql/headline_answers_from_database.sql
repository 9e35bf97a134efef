SELECT * FROM {{ headline_answers }}
