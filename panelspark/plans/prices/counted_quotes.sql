-- Each quote with a positive price once, with the first day of its month.
SELECT DISTINCT *, date_trunc('month', quoted_on)::DATE AS month_start FROM price_quotes WHERE price > 0
