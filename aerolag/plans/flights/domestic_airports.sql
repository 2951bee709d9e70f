SELECT unnest([
    'ABB', 'ABV', 'AKR', 'BCU', 'BNI', 'CBQ', 'DKA', 'ENU', 'GMO', 'IBA', 'ILR', 'JOS', 'KAD',
    'KAN', 'LOS', 'MDI', 'MIU', 'MXJ', 'PHC', 'PHG', 'QOW', 'QRW', 'QUO', 'SKO', 'YOL', 'ZAR'
]) AS code
