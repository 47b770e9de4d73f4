-- Share of dimension rows per release year with a non-blank transcript.
SELECT year(release_date)::INTEGER AS release_year, count(*)::BIGINT AS comics,
       (count(*) FILTER (WHERE raw_transcript IS NOT NULL
                         AND length(regexp_replace(raw_transcript, '^\s+|\s+$', '', 'g')) > 0))::BIGINT AS with_transcript,
       ((count(*) FILTER (WHERE raw_transcript IS NOT NULL
                          AND length(regexp_replace(raw_transcript, '^\s+|\s+$', '', 'g')) > 0)) / count(*))::DOUBLE AS coverage
FROM comic_dim WHERE release_date IS NOT NULL GROUP BY 1
