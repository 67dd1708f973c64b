SELECT * FROM carriers
