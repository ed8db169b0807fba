-- Share of each feed's records whose easy code belongs to a created prospect, per month.
with known as (
    select distinct try_cast(try_cast(trim(
               case when json_valid(integrations) then json_extract_string(integrations, '$.altitudeContactProfile.id') end
           ) as decimal(38,0)) as bigint) as code
    from crm_events where event_kind = 'opportunity_created'
),
rec as (
    select distinct on (source_table, record_id) * from (
        select 'I' as source_table, call_id as record_id, id_easycode as code, fentradacampana as entry from inbound_calls
        union all select 'O', call_id, id_easycode, ct_visita from outbound_calls
        union all select '8', call_id, perfildirectorio, fentradacampana from contact_centre_calls)
)
select source_table, cast(date_trunc('month', entry) as date) as entry_month, count(*) as n_leads,
       count(*) filter (where code is not null and code <> 0 and code in (select code from known where code is not null)) as n_matched,
       n_matched / n_leads as match_rate
from rec group by all
