-- Prospects created since 2017 whose ACD (by name, in force) is not a recall channel.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p,
           case when json_valid(integrations) then json_extract_string(integrations, '$.altitudeContactProfile.id') end as easy
    from crm_events
),
cr as (
    select * from (
        select *, row_number() over (partition by p order by event_datetime desc nulls first, event_id desc) as rn
        from ev where event_kind = 'opportunity_created' and p is not null) where rn = 1
),
pr as (
    select opportunity_number, p, easy,
           coalesce(timezone('Europe/Madrid', lead_generation_datetime at time zone 'UTC'), creation_datetime) as creation,
           acd_description
    from cr
),
acd as (
    select trim(upper(desacd)) as acd_code, nombre as ds_acd, trim(canal_cdm) as channel_cdm,
           fecha_inicio as dt_start, fecha_fin as dt_end
    from acd_master where regexp_full_match(trim(idacd), '[+-]?[0-9]+')
)
select distinct pr.opportunity_number, pr.p as id_prospect, pr.easy as id_easy_code,
       pr.creation as dh_prospect_creation, a.acd_code, a.channel_cdm
from pr join acd a on upper(trim(pr.acd_description)) = upper(trim(a.ds_acd))
    and a.dt_start <= cast(pr.creation as date) and cast(pr.creation as date) <= a.dt_end
where year(pr.creation) >= 2017 and a.channel_cdm not like '%RELL%'
