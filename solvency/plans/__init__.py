"""Jobs: end-to-end runs over a folder of tables, including the writing stages."""
