-- ACD master rows with a whole-number id, typed and normalised.
select cast(trim(idacd) as bigint) as id_acd,
       trim(upper(desacd)) as acd_code, nombre as ds_acd, medio as source, medio as source_esp,
       medio_cdm as source_cdm, clasificacion_submedio as source_subcategory, canal as channel,
       trim(canal_cdm) as channel_cdm, upper(tlf) as phone_number, empresa as company_name,
       cast(null as varchar) as ds_business_model, ds_tipologia_campana as ds_campaign_type,
       fecha_inicio as dt_start, fecha_fin as dt_end
from acd_master
where regexp_full_match(trim(idacd), '[+-]?[0-9]+')
