SELECT * FROM definitions
