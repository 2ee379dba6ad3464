SELECT viewerId, startdate, asset_id, playingunixtimems, country, errorlist, startuperror, zero_play, missing_asset FROM raw
