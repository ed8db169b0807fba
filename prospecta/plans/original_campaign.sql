-- Earliest usable non-referral original campaign.
with prof as (
    select id_easycode,
           try_cast(try_cast(trim(sidprospecto) as decimal(38,0)) as bigint) as id_prospect,
           try_cast(try_cast(trim(srelacionadaprospectid) as decimal(38,0)) as bigint) as id_prospect_related,
           case when regexp_full_match(dfechacreavisita, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                then try_cast(replace(dfechacreavisita, 'T', ' ') as timestamp) end as dh_visit_crea,
           trim(scampanacreacionprospecto) as c, trim(srscampanaoriginal) as o,
           srefercampanaorigen as refer, trim(campania) as k
    from contact_profiles
),
r as (
    select *, row_number() over (partition by id_prospect order by dh_visit_crea asc nulls last, o asc) as rn
    from prof
    where o is not null and o not in ('', 'SP_PbkCalls', 'SP_RunScript', 'SP_AsignMkt', 'SP_AsignManager', 'SP_AsignOthers') and o not like 'SP_TC%' and o not like 'SP_TS%'
      and upper(o) not like '%REFERIDO%' and id_prospect is not null
)
select id_prospect, o as campaign_crea, dh_visit_crea from r where rn = 1
