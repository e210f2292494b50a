SELECT * FROM municipalities
