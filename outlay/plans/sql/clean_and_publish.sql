SELECT * FROM ({published})
