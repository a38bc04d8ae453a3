SELECT * FROM typed_changes WHERE is_newest AND op <> 'd'
