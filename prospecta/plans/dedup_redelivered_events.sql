-- Distinct messages (all columns compared) with their number of copies.
with d as (select *, count(*) as n_copies from crm_events group by all)
select event_id, event_kind, n_copies from d
