-- Prospects with a created or offer message owned by TLVANU (any case).
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p,
           case when json_valid(ownership) then json_extract_string(ownership, '$.ownerUserId') end as owner
    from crm_events
)
select distinct p as id_prospect from ev
where p is not null and event_kind in ('opportunity_created', 'offer_sent') and upper(owner) = 'TLVANU'
