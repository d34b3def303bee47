-- uses: book_words, title_words, links
WITH
    titles AS (
        SELECT page::BIGINT AS page, list(word ORDER BY place) AS words
        FROM title_words
        WHERE regexp_full_match(title_words.page, '[+-]?\d{1,18}')
        GROUP BY title_no, title_words.page
        HAVING count(*) >= 2
    ),
    phrases AS (
        SELECT words, first(page ORDER BY coalesce(inbound, 0) DESC, page DESC) AS page
        FROM titles LEFT JOIN (SELECT dst AS page, count(*) AS inbound FROM links GROUP BY dst) USING (page)
        GROUP BY words
    ),
    places AS (
        SELECT *, row_number() OVER in_order AS position, lead(word) OVER in_order AS next_word
        FROM book_words
        WINDOW in_order AS (PARTITION BY book_id ORDER BY line_no, place)
    ),
    starts AS (
        SELECT book_id, position AS start, line_no, page, words, unnest(range(len(words))) AS step
        FROM places JOIN phrases ON words[1] = word AND words[2] = next_word
    ),
    mentions AS (
        SELECT starts.book_id, page, starts.line_no
        FROM starts JOIN places ON places.book_id = starts.book_id AND position = start + step AND word = words[step + 1]
        GROUP BY starts.book_id, page, starts.line_no, start, words
        HAVING count(*) = len(words)
    )
SELECT book_id, page, count(*) AS mentions, min(line_no) AS first_line_no FROM mentions GROUP BY ALL
