-- uses: moving_means
SELECT * FROM moving_means
