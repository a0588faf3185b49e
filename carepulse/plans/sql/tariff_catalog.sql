SELECT * FROM tariff_catalog
