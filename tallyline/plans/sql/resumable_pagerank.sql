-- uses: ranks
SELECT page, rank, NULL::INTEGER AS resumed_from FROM ranks
