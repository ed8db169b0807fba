-- Distinct override pairs, their row counts and per-prospect distinct values.
with pairs as (
    select id_prospecto, campana_crea_real, count(*) as n_rows
    from campaign_overrides group by id_prospecto, campana_crea_real
)
select p.id_prospecto, p.campana_crea_real, p.n_rows,
       (select count(distinct campana_crea_real) from campaign_overrides o where o.id_prospecto = p.id_prospecto) as n_values
from pairs p
