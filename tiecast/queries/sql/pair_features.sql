SELECT * FROM examples
