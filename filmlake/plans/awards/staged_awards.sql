SELECT * EXCLUDE (notes, delivered_on) FROM awards
