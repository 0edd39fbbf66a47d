['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']
