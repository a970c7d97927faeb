-- uses: rule_matches
SELECT text AS rule_text, id, segment, domainname, month
FROM (SELECT DISTINCT * FROM rule_matches WHERE matched_by = 'gws')
