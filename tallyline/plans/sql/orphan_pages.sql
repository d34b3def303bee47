-- uses: links
SELECT page FROM link_lists EXCEPT SELECT dst FROM links
