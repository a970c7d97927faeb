SELECT * FROM campaign_facts WHERE id IS NOT NULL AND campaign_type <> 'retarget'
