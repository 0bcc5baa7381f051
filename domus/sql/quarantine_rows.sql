WITH {{_clean}}
SELECT b.* FROM clean c POSITIONAL JOIN listing_bronze b WHERE c.listing_id IS NULL
