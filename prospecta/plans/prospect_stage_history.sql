-- Every prospect's stage at each time at which a message may change it, equal
-- neighbours merged. The stage at a time follows from the messages up to then.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p
    from crm_events where event_datetime is not null
),
created as (
    select distinct on (p, event_datetime) p, event_datetime as t, opportunity_number as deal
    from ev where event_kind = 'opportunity_created' and p is not null
    order by p, event_datetime, event_id desc
),
closes as (select opportunity_number as deal, min(event_datetime) as t from ev where event_kind = 'opportunity_closed' group by 1),
kinds as (select p, event_kind, min(event_datetime) as t from ev where p is not null and event_kind <> 'opportunity_closed' group by 1, 2),
points as (
    select p, t from created union select p, t from kinds
    union select p, closes.t from created join closes using (deal)
),
stands as (select q.p, q.t, c.deal from points q asof join created c on q.p = c.p and q.t >= c.t),
stages as (
    select s.p, s.t,
           case when exists (select 1 from kinds k where k.p = s.p and k.t <= s.t and event_kind = 'visit_installed') then 'INSTALLED'
                when exists (select 1 from kinds k where k.p = s.p and k.t <= s.t and event_kind = 'offer_sent') then 'OFFERSENT'
                when exists (select 1 from closes c where c.deal = s.deal and c.t <= s.t) then 'CLOSED'
                when exists (select 1 from kinds k where k.p = s.p and k.t <= s.t and event_kind = 'visit_assigned') then 'ASSIGNED'
                when exists (select 1 from kinds k where k.p = s.p and k.t <= s.t and event_kind = 'visit_booked') then 'BOOKED'
                when exists (select 1 from kinds k where k.p = s.p and k.t <= s.t and event_kind = 'opportunity_updated') then 'UPDATED'
                else 'CREATED' end as stage
    from stands s
),
changed as (select * from stages qualify stage is distinct from lag(stage) over (partition by p order by t))
select p as id_prospect, stage as prospect_status, t as valid_from, lead(t) over (partition by p order by t) as valid_to
from changed
