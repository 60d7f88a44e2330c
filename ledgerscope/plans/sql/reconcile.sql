-- uses: clean
SELECT * FROM recon
