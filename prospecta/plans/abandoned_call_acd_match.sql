-- Contact-centre calls with the ACD found by dialled number for abandoned calls.
with acd as (
    select cast(trim(idacd) as bigint) as id_acd, trim(upper(desacd)) as acd_code, nombre as ds_acd,
           medio as source, medio as source_esp, medio_cdm as source_cdm,
           clasificacion_submedio as source_subcategory, canal as channel,
           trim(canal_cdm) as channel_cdm, upper(tlf) as phone_number, empresa as company_name,
           cast(null as varchar) as ds_business_model, ds_tipologia_campana as ds_campaign_type,
           fecha_inicio as dt_start, fecha_fin as dt_end
    from acd_master where regexp_full_match(trim(idacd), '[+-]?[0-9]+')
),
calls as (select distinct on (call_id) * from contact_centre_calls)
select c.call_id, c.campania, c.tr_num_900, a.id_acd, a.acd_code, a.source_cdm, a.channel_cdm
from calls c left join acd a
  on c.campania = 'SP_RcvAbandoned'
 and a.phone_number is not null and a.phone_number <> 'X'
 and substr(a.acd_code, 1, 1) <> '6'
 and c.tr_num_900 = a.phone_number
 and a.dt_start <= cast(c.fentradacampana as date) and cast(c.fentradacampana as date) <= a.dt_end
