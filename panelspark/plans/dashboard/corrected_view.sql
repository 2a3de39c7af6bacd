-- uses: corrected_records AS macro_records, master_view
SELECT * FROM master_view
