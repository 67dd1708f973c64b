SELECT * FROM routes
