SELECT * FROM (SELECT * FROM billed ORDER BY id_trx DESC LIMIT 3) t ORDER BY id_trx
