SELECT folio_id, 1 + coalesce(list_unique(companion_ids), 0)::BIGINT AS adults FROM folios
