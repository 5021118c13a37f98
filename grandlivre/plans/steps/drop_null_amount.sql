SELECT {{line_columns}} FROM gl_posted WHERE amount IS NOT NULL
