SELECT topic, record_offset, outcome AS reason, appended_at, record_key FROM opened_records WHERE outcome LIKE 'bad%'
