-- uses: agreed_values
SELECT * REPLACE (round(value::VARCHAR::DECIMAL(38, 20), 4)::VARCHAR::DOUBLE AS value) FROM agreed_values
