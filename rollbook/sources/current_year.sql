-- uses: years
SELECT * FROM years WHERE cy_offset = 0
