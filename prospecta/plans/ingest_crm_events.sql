-- Typed lifecycle messages, one per distinct row, with validity flag.
with d as (select distinct * from crm_events),
t as (
    select event_id, event_kind, opportunity_number,
           try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as id_prospect,
           event_datetime,
           case when json_valid(ownership) then json_extract_string(ownership, '$.ownerUserId') end as owner_user_id,
           case when json_valid(ownership) then json_extract_string(ownership, '$.costCenter') end as cost_center,
           case when json_valid(integrations) then json_extract_string(integrations, '$.altitudeContactProfile.id') end as easy_code,
           case when regexp_full_match(left(proctime, 14), '[0-9]{14}')
                then try_strptime(left(proctime, 14), '%Y%m%d%H%M%S') end as load_ts
    from d
)
select *, not (event_datetime is null or (event_kind <> 'opportunity_closed' and id_prospect is null)) as is_valid
from t
