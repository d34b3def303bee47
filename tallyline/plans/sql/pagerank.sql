-- uses: named_ranks
SELECT page, rank FROM named_ranks WHERE damping = 0.8 AND iteration = 10
