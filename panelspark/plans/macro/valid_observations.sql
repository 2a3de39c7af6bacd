-- uses: observations
SELECT * FROM observations WHERE value BETWEEN min_valid AND max_valid
