-- One current campaign per agent code, mapped to the dialler campaign.
with cand as (
    select upper(a.matricula) as id_user, a.campania_actual, m.campana_altitude as campaign_altitude
    from agents a left join campaign_map m on a.campania_actual = m.campana_contactcenter
    where a.campania_actual is not null and a.ln <> '866'
),
r as (
    select *, row_number() over (partition by id_user order by campania_actual asc, campaign_altitude asc nulls last) as rn
    from cand
)
select id_user, campania_actual, campaign_altitude from r where rn = 1
