-- Unicode white space, for use inside a character class.
\t-\r\x{85}\pZ
