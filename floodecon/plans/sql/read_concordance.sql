SELECT DISTINCT original, target FROM sector_concordance WHERE mapping = 's16_to_6'
