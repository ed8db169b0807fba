-- Prospects of deals closed by a merge into another opportunity.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p
    from crm_events
)
select distinct c.opportunity_number, c.p as id_prospect
from ev c
where c.event_kind = 'opportunity_created' and c.p is not null
  and c.opportunity_number in (
      select opportunity_number from ev
      where event_kind = 'opportunity_closed' and number_integration_id is not null
        and change_reason like '%Due to Opp%')
