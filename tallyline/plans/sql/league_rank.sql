-- uses: members
SELECT page, in_degree, rank FROM members
