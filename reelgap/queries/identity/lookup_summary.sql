-- uses: audit_title_identity
SELECT count(*) FILTER (confirmed) AS n_confirmed, count(*) FILTER (NOT confirmed) AS n_unconfirmed,
       coalesce(sum(n_other_film + n_no_identity), 0)::BIGINT AS n_wrong_candidates,
       coalesce(sum(n_not_found), 0)::BIGINT AS n_not_found, coalesce(sum(n_failed), 0)::BIGINT AS n_failed
FROM audit_title_identity
