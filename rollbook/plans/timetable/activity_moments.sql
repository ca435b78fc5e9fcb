-- Every activity with each moment that its week pattern stands for.
-- uses: current_year
SELECT a_id, a_reference, a_name, a_start, a_end, a_weekpattern,
       date_trunc('week', ay_start)::DATE + (7 * week + isodow(a_start) - 1)::INT + a_start::TIME AS moment
FROM (SELECT *, unnest(range(length(a_weekpattern))) AS week FROM activities), current_year
WHERE a_weekpattern[week + 1] = '1' AND moment BETWEEN a_start AND a_end
