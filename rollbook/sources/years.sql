-- One row per academic year.
SELECT * FROM academic_years WHERE ht_half_term = 'AU1'
