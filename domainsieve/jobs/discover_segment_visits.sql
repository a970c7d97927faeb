-- uses: rule_matches
SELECT DISTINCT id, segment, domainname, month FROM rule_matches
