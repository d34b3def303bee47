-- uses: degrees
SELECT page, declared, in_degree, out_degree FROM degrees
