-- uses: rule_matches
SELECT DISTINCT text AS rule_text, id, segment, domainname, month FROM rule_matches WHERE matched_by = 'kw'
