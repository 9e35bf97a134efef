SELECT * FROM {{ listed_trips }} WHERE service = 'yellow'
