-- Latest close time per prospect; closes without a prospect id reach
-- every prospect of their deal through the created messages.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p
    from crm_events
),
bridge as (
    select distinct opportunity_number, p from ev
    where event_kind = 'opportunity_created' and p is not null
),
owned as (
    select c.p as p, c.event_datetime from ev c
    where c.event_kind = 'opportunity_closed' and c.p is not null
    union all
    select b.p, c.event_datetime from ev c join bridge b on b.opportunity_number = c.opportunity_number
    where c.event_kind = 'opportunity_closed' and c.p is null
)
select p as id_prospect, max(event_datetime) as dh_closed_event from owned group by p
