-- Prospect / inbound-lead pairs on the easy code, lead entry + 100 days >= creation.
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
    select p, try_cast(try_cast(trim(easy) as decimal(38,0)) as bigint) as code,
           coalesce(timezone('Europe/Madrid', lead_generation_datetime at time zone 'UTC'), creation_datetime) as creation
    from cr
)
select distinct pr.p as id_prospect, c.call_id, pr.creation as dh_prospect_creation,
       c.fentradacampana as dh_campaign_entry
from pr join inbound_calls c on c.id_easycode = pr.code
where pr.code is not null and pr.code <> 0 and c.id_easycode <> 0
  and c.fentradacampana + interval 100 day >= pr.creation
