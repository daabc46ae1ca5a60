-- Each source's latest release.
-- uses: releases
SELECT source_id, fetched_at, horizon FROM releases WHERE next_fetched_at IS NULL
