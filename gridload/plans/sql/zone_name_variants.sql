SELECT * FROM name_variants
