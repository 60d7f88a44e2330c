-- uses: clean
SELECT * FROM recon WHERE NOT reconciled
