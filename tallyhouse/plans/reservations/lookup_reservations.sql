-- The tokens held by everyone who asks to cancel.
SELECT pool_id, pesel, idr
FROM res_reservation
WHERE pesel <> '' AND pesel IN (SELECT pesel FROM res_request WHERE op = 'cancel')
