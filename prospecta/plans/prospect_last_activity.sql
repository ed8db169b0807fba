-- Greatest newest-time over the seven kinds and the back-filled close,
-- converted from UTC to Madrid wall time.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p
    from crm_events
),
latest as (
    select event_kind, p, event_datetime, opportunity_number,
           row_number() over (partition by event_kind, p
                              order by event_datetime desc nulls first, event_id desc) as rn
    from ev where p is not null
),
lk as (select * from latest where rn = 1),
close_opp as (
    select opportunity_number, event_datetime,
           row_number() over (partition by opportunity_number
                              order by event_datetime desc nulls first, event_id desc) as rn
    from ev where event_kind = 'opportunity_closed'
),
bridge as (
    select distinct opportunity_number, p from ev
    where event_kind = 'opportunity_created' and p is not null
),
backfill as (
    select p, max(event_datetime) as t from (
        select c.p as p, c.event_datetime from ev c
        where c.event_kind = 'opportunity_closed' and c.p is not null
        union all
        select b.p, c.event_datetime from ev c join bridge b on b.opportunity_number = c.opportunity_number
        where c.event_kind = 'opportunity_closed' and c.p is null
    ) group by p
),
cr as (select * from lk where event_kind = 'opportunity_created'),
times as (
    select cr.p, cr.event_datetime as t from cr
    union all
    select lk.p, lk.event_datetime from lk join cr on cr.p = lk.p
    where lk.event_kind in ('visit_booked', 'visit_assigned', 'opportunity_updated', 'visit_installed', 'offer_sent')
    union all
    select cr.p, co.event_datetime from cr join close_opp co
        on co.opportunity_number = cr.opportunity_number and co.rn = 1
    union all
    select cr.p, b.t from cr join backfill b on b.p = cr.p
)
select cr.p as id_prospect,
       timezone('Europe/Madrid', (select max(t) from times where times.p = cr.p) at time zone 'UTC')
           as dh_last_modification
from cr
