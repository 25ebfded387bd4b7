SELECT NULL::BIGINT AS pos, appid, name, NULL::VARCHAR AS pool FROM app_catalog
