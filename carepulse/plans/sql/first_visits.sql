SELECT * FROM billed ORDER BY id_trx LIMIT 5
