-- uses: visits_by_label
WITH words AS (
    SELECT segment, domainname, lower(unnest(regexp_extract_all(domainname, '[a-zA-Z]{4,}'))) AS word
    FROM (SELECT DISTINCT segment, domainname FROM visits_by_label WHERE segment IS NOT NULL)
), counted AS (
    SELECT DISTINCT segment, word,
           count(DISTINCT domainname) OVER (PARTITION BY word, segment) AS domains,
           count(DISTINCT domainname) OVER (PARTITION BY word) AS all_domains
    FROM words
)
SELECT *, domains / all_domains AS share,
       EXISTS (FROM segment_rules r WHERE method = 'kw' AND r.text = c.word AND r.segment = c.segment) AS is_rule
FROM counted c
WHERE domains >= 3 AND domains / all_domains >= 0.5
