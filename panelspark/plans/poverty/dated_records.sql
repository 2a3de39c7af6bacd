-- uses: typed_records
SELECT * FROM typed_records WHERE country_code IS NOT NULL AND year IS NOT NULL
